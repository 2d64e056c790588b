"""Reading raw records, the table catalog and file sinks."""
