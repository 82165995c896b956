-- Command packets: time, announced text size and the text, bounded by the payload.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
p as (select recording_id, system_id, packet_id, hex(payload) as h, octet_length(payload) as size
      from valid where payload_type = 6),
s as (select *, case when size >= 10 then ('0x' || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT end as ts from p)
select recording_id, system_id, packet_id,
  case when size >= 12 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end as t_ns,
  ts::INTEGER as text_size,
  case when size >= 12 then split_part(decode(unhex(substr(h, 25, 2 * (least(ts, size - 12))))), chr(0), 1) end as text
from s
