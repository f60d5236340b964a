-- uses: documents, records, flat=clean_records, transposed
SELECT * FROM transposed
