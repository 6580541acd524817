created_at >= TIMESTAMPTZ '2025-03-15 20:30:00+00'
