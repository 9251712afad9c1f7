SELECT * EXCLUDE (exported_at, place) FROM ($roster_entries)
