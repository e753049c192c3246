-- Each landed reading's newest revision.
WITH revisions AS $parsed_landed SELECT * FROM $newest_revisions
