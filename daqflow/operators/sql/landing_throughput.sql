-- Landed packets and bytes per box and minute of landing.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1)
select system_id, date_trunc('minute', landed_at) as window_start, count(*) as packets, sum(16 + payload_size) as bytes,
       count(*) filter (where payload_type = 2) as data_packets, count(distinct recording_id) as recordings
from valid group by all
