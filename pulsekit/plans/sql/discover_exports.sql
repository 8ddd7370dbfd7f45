-- Landed files an import takes: upper-case .CSV names not marked Imported_.
SELECT file_path AS source_file, arrived_ts FROM hr_exports
WHERE regexp_extract(file_path, '[^/]*$') LIKE '%.CSV'
  AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), 'Imported_')
