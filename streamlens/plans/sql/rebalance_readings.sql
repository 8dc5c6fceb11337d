SELECT seq, id, timestamp, temperature, arrived_at FROM readings
