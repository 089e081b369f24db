"""Sources: table scans, the CSV load batch, JDBC, stored responses, attachments."""
