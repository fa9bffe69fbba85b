-- The order feed, unchanged after a JSON round trip.
SELECT * FROM order_feed
