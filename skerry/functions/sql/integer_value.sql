CASE WHEN regexp_full_match($argument, '\s*[+-]?\d+\s*') THEN try_cast($argument AS BIGINT) END
