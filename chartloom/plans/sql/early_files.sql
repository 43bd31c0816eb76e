FROM json_files WHERE epoch(received_at) < epoch(TIMESTAMP '2026-01-20')
