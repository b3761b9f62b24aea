"""Writers: lake snapshots, catalog tables and views."""
