-- Holes in each channel's packet counter.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
g as (
  select recording_id, system_id, channel, packet_id,
         lag(packet_id) over (partition by recording_id, system_id, channel order by packet_id) as prev_packet_id
  from valid where payload_type = 2)
select recording_id, system_id, channel, prev_packet_id, packet_id, packet_id - prev_packet_id - 1 as gap_size
from g where packet_id - prev_packet_id > 1
