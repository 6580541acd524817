SELECT {{hour_of_file}} AS archive_hour FROM archive_files WHERE archive_hour IS NOT NULL
