-- The signals that every monitor sends, in the order of their flags, with their valid ranges.
SELECT place, modality, low::DOUBLE AS low, high::DOUBLE AS high
FROM (
    VALUES (1, 'hr', 0, 350), (2, 'temp', 25, 45), (3, 'SpO2', 0, 100), (4, 'battery', 0, 100)
) ranges(place, modality, low, high)
