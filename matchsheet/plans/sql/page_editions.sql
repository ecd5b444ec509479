SELECT page_id, url, edition_id, kind, current FROM pe
