-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: no_members as stored_members, sightings, members, new_facts as fact_flight
-- with: new_airlines as dim_airline, new_airports as dim_airport, new_dates as dim_date
-- with: new_passengers as dim_passenger, new_lookups as dim_lookup, labelled_facts
-- with: flights_by_airline, top_destinations, passengers_by_gender, flights_by_status
-- with: avg_delay_by_airline, revenue_by_currency, payment_method_usage, top_routes
-- with: flights_by_month, bookings_by_channel, avg_price_by_cabin, passengers_by_nationality
-- with: avg_bags_by_channel, cancellations_by_airline, flights_by_aircraft
-- with: report_suite
SELECT * FROM report_suite
