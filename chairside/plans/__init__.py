"""Jobs over the clinic tables: the daily load, backfill, reports, checks and serving."""
