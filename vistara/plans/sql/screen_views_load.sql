-- Screen views once per seq.
SELECT DISTINCT * FROM screen_views
