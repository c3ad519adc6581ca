CASE WHEN isfinite(try_cast($argument AS DOUBLE)) THEN try_cast($argument AS DOUBLE) END
