-- uses: parse_packets, standard_ranges
SELECT seq, modality, value,
       CASE WHEN value IS NULL THEN 'NAN' WHEN value BETWEEN low AND high THEN 'OK' ELSE 'INV' END
           AS status
FROM (
    SELECT seq, unnest([1, 2, 3, 4]) AS place, unnest([hr, "temp", spo2, battery]) AS value
    FROM parse_packets
) JOIN standard_ranges USING (place)
