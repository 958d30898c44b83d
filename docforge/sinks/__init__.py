"""Writers for stored tables, bulk request files and the bulk endpoint."""
