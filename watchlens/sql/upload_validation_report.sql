WITH lines AS (
  SELECT upload_id, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS text
  FROM upload_lines
),
csv_names AS (
  SELECT f.upload_id,
         CASE WHEN coalesce(h.header, '') = '' THEN []::VARCHAR[]
              ELSE string_split(h.header, ',') END AS names
  FROM upload_files f
  LEFT JOIN (
    SELECT upload_id,
           CASE WHEN prefix(text, chr(65279)) THEN text[2:] ELSE text END AS header
    FROM lines WHERE line_no = 1
  ) h USING (upload_id)
  WHERE f.file_format = 'csv'
),
json_names AS (
  SELECT f.upload_id, coalesce(k.names, []::VARCHAR[]) AS names
  FROM upload_files f
  LEFT JOIN (
    SELECT upload_id, flatten(list(json_keys(text))) AS names
    FROM lines
    WHERE text <> '' AND json_valid(text) AND json_type(text) = 'OBJECT'
    GROUP BY upload_id
  ) k USING (upload_id)
  WHERE f.file_format = 'json'
),
names AS (SELECT * FROM csv_names UNION ALL SELECT * FROM json_names),
missing AS (
  SELECT upload_id,
         array_to_string(list_filter(['Date', 'SkipRate_pct', 'UserID', 'VideoID', 'WatchTime_sec'],
                                     lambda x: NOT list_contains(names, x)), ', ') AS missing_columns
  FROM names
)
SELECT f.upload_id, f.file_format,
       CASE WHEN m.missing_columns = '' THEN 'accepted' ELSE 'fallback' END AS status,
       m.missing_columns
FROM upload_files f JOIN missing m USING (upload_id)
