-- Every stored event row, unchanged.
SELECT * FROM event_archive
