"""Raw table schemas, readers and writers."""
