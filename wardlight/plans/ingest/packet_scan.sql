SELECT row_number() OVER (ORDER BY ts_ing, seq) AS arrival, seq, ts_ing, line FROM packets
