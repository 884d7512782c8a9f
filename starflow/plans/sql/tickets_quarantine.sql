-- with: landed_tickets as raw_tickets, feed_fields, cells
SELECT row_pos, field_name, fault, raw_value FROM cells WHERE fault IS NOT NULL
