SELECT * EXCLUDE ms FROM clicks
