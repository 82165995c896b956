-- Packets and bytes by payload type per recording.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1)
select recording_id, payload_type,
       case payload_type when 2 then 'CH_DATA' when 3 then 'PTP4L' when 4 then 'PHC2SYS' when 5 then 'PPS_SYNC'
            when 6 then 'LCS_CMD' when 11 then 'TIME_STAMPS' when 12 then 'RECORD_EVENT' else 'UNKNOWN' end as payload_label,
       payload_type = 2 as is_data, count(*) as packets, sum(16 + payload_size) as bytes
from valid group by recording_id, payload_type
