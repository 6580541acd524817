SELECT archive_hour FROM ingest_log WHERE status = 'success'
