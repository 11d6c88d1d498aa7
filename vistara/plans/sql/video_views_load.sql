-- Every view segment, repeats kept.
SELECT * FROM video_views
