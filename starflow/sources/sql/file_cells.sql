-- One row per data row of the files and feed field, bound by the header of its file.
SELECT
    line.feed, line.file_name, line.row_no, line.row_pos, field_name,
    line.fields[list_position(head.fields, field_name)] AS raw_value
FROM file_lines line
JOIN file_lines head ON (head.feed, head.file_name, head.row_no) = (line.feed, line.file_name, 0)
JOIN feed_fields ON feed_fields.feed = line.feed
WHERE line.row_no > 0
