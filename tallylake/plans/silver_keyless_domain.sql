SELECT * FROM seats
