-- uses: unpivot_modalities
SELECT seq, modality, sensor_id, ts_smp, ts_ing, value,
       CASE WHEN contains(flags, 'TS_INV') THEN 3
            WHEN contains(flags, 'TS_IMP') THEN 4
            WHEN contains(flags, modality || '_INV') THEN 1
            WHEN contains(flags, modality || '_NAN') THEN 2
            ELSE 0 END::BIGINT AS flag_type_code
FROM unpivot_modalities
