SELECT filepath, min(filepath) OVER alike AS copy_of, count(*) OVER alike AS files_alike,
       sha256(filebytes) AS sha256
FROM workbook_files
WHERE filebytes <> ''::BLOB
WINDOW alike AS (PARTITION BY filebytes)
QUALIFY filepath <> copy_of
