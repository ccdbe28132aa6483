-- uses: pivot_features
FROM pivot_features WHERE hr IS NOT NULL AND "temp" IS NOT NULL AND spo2 IS NOT NULL
