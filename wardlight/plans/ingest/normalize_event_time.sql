-- uses: parse_packets
WITH split AS (
    SELECT seq, regexp_extract(
        regexp_replace(
            event_timestamp, '^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)', '\1-\2-\3T\4:\5:\6'
        ),
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d)(?::(\d\d)(?::(\d\d)(?:[.,](\d+))?)?)?'
            || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)?)?$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'oh', 'om']
    ) AS part
    FROM parse_packets
), numbers AS (
    SELECT seq, try_cast(part.day AS DATE) AS day,
           ('0' || part.h)::INT AS h, ('0' || part.m)::INT AS m, ('0' || part.s)::INT AS s,
           ('0' || part.oh)::INT AS oh, ('0' || part.om)::INT AS om,
           left(part.fraction || '000000', 6)::INT AS us,
           CASE part.sign WHEN '-' THEN -1 ELSE 1 END AS sign
    FROM split
), instants AS (
    SELECT seq, CASE WHEN year(day) > 0 AND greatest(h, oh) < 24 AND greatest(m, s, om) < 60
        THEN epoch_us(day) + us
            + 1000000::BIGINT * (h * 3600 + m * 60 + s - sign * (oh * 3600 + om * 60))
        ELSE 0 END AS instant
    FROM numbers
)
SELECT seq, make_timestamptz(instant) AS ts_smp, instant = 0 AS ts_invalid FROM instants
