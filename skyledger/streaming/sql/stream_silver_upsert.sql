SELECT * FROM $newest_landed
