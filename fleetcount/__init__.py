"""fleetcount: passenger counting and ridership analytics for a bus fleet on Apache Spark.

Camera footage is cropped, packed and batched into messages, the messages are decoded
and scored by an object detector, the person counts become occupancy readings, and the
readings table answers the dashboard's ridership questions.  Every step is a plain
``DataFrame -> DataFrame`` function so the same code serves batch jobs and streams.
"""

__all__ = ["session", "schemas"]


def _ship_by_value() -> None:
    """Pickle fleetcount's functions by value, so Python workers need no installed copy."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
