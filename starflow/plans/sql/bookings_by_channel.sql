-- with: labelled_facts
SELECT sales_channel, count(*) AS bookings
FROM labelled_facts
WHERE sales_channel IS NOT NULL
GROUP BY ALL
ORDER BY bookings DESC, sales_channel
