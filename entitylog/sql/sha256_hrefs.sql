-- SHA-256 of each distinct href.
SELECT entity_href, sha256(entity_href) AS href_sha256 FROM (SELECT DISTINCT entity_href FROM entity_log)
