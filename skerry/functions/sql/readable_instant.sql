-- An ISO date and time with Z or an offset as a UTC timestamp, else null.
CASE WHEN regexp_full_match($argument, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
     THEN timezone('UTC', try_cast(regexp_replace($argument, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)) END
