"""Raw-table schemas, readers, validation and the published-table store."""
