-- Badly framed rows per recording.
select recording_id, count(*) as bad_rows, coalesce(sum(octet_length(payload)), 0) as bad_bytes,
       min(landed_at) as first_landed_at
from packets where packet_type <> 170
group by recording_id
