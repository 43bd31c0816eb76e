-- The NDJSON lines among everything delivered, with their time of arrival.
-- uses: update_instants
SELECT update_instants.*, line_no, received_at, make_timestamp(epoch_us(received_at))::DATE AS received_day
FROM update_instants JOIN export_lines ON export_lines.file_path = update_instants.file_path AND line_no = pos
