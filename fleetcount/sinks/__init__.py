"""Writers: the readings table, document tables, message topics and file exports."""
