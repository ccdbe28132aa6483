-- uses: route_health_events
SELECT * FROM route_health_events
