SELECT song, title, song_id, plays, count(*) OVER (PARTITION BY song) AS candidates
FROM (SELECT song, trim(regexp_replace(lower(nfc_normalize(song)), '[ \t\r\n]+', ' ', 'g'), ' ') AS form,
             count(*) AS plays
      FROM unmatched GROUP BY ALL)
JOIN (SELECT DISTINCT title, song_id,
             trim(regexp_replace(lower(nfc_normalize(title)), '[ \t\r\n]+', ' ', 'g'), ' ') AS form
      FROM song_data WHERE song_id IS NOT NULL) USING (form)
WHERE form <> ''
