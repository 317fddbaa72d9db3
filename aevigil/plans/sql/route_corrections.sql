-- route_corrections: what the query returns, in DuckDB SQL over the landed tables.
select seq,
    case
        when json_valid(payload)
            and json_type(payload) = 'OBJECT'
            and json_type(payload, '$.type') = 'VARCHAR'
            and json_extract_string(payload, '$.type') in ('risk', 'temporal')
        then json_extract_string(payload, '$.type')
        else 'invalid_type'
    end as route
from correction_requests
