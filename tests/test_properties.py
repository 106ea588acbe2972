"""Property checks: lossless round trips, order-free volumes and form parsing that agrees with
a plain statement of the rule on arbitrary text."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetcount.functions import codecs
from fleetcount.functions.detectors import MarkerDetector, person_count
from fleetcount.operators import maintenance
from tests import bruteforce as bf

images = st.tuples(st.integers(1, 24), st.integers(1, 24), st.integers(0, 2**32 - 1)).map(
    lambda t: np.random.default_rng(t[2]).integers(0, 256, size=(t[0], t[1], 3), dtype=np.uint8))


@settings(max_examples=60, deadline=None)
@given(images)
def test_pack_unpack_is_identity(img):
    payload, encoded = codecs.pack_image(img)
    assert len(codecs.xz_decompress(payload)) == encoded
    assert (codecs.unpack_literal(codecs.bytes_to_literal(payload)) == img).all()


@settings(max_examples=200, deadline=None)
@given(st.binary(max_size=300))
def test_literal_round_trip(data):
    assert codecs.literal_to_bytes(codecs.bytes_to_literal(data)) == data


def _marker_still(persons: int, others: int) -> np.ndarray:
    img = np.zeros((32, 32, 3), np.uint8)
    for i in range(persons + others):
        y, x = divmod(i, 4)
        img[y * 8:(y + 1) * 8, x * 8:(x + 1) * 8] = (255, 0, 0) if i < persons else (0, 0, 255)
    return img


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10), st.integers(0, 5)), min_size=1, max_size=15), st.randoms())
def test_volume_ignores_frame_order(specs, rnd):
    stills = [_marker_still(p, min(o, 15 - p)) for p, o in specs]
    counts = [person_count(b) for b in MarkerDetector().detect(stills)]
    assert counts == [p for p, _ in specs]
    shuffled = stills[:]
    rnd.shuffle(shuffled)
    assert max(person_count(b) for b in MarkerDetector().detect(shuffled)) == max(counts)


form_text = st.one_of(
    st.text(alphabet=st.sampled_from(list("0123456789 .+-e\t") + ["１", "٣", "a"]), max_size=12),
    st.integers(-2**33, 2**33).map(str),
    st.integers(-99999, 99999).map(lambda i: f"{i}.0"),
    st.none(),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(form_text, min_size=20, max_size=60))
def test_form_parsing_matches_rule(spark, texts):
    df = spark.createDataFrame([(i, t, "1", "1") for i, t in enumerate(texts)],
                               "request_id long, bus_id string, route string, passengers string")
    checked = maintenance.validate_readings(df).orderBy("request_id").collect()
    assert len(checked) == len(texts)
    assert [r.bus_id for r in checked] == [bf.form_int(t) for t in texts]
    assert all((r.reason is None) == (r.bus_id is not None) for r in checked)


@settings(max_examples=100, deadline=None)
@given(st.binary(max_size=200), st.sampled_from(["literal", "base64"]))
def test_wire_round_trip(data, wire):
    text = codecs.encode_wire(data, wire)
    assert codecs.decode_wire(text, wire) == data
    assert codecs.decode_wire(text, "auto") == data
