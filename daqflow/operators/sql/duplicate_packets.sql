-- Packet keys landed more than once.
select recording_id, system_id, channel, payload_type, packet_id, count(*) as copies,
       count(distinct (payload, payload_size)) = 1 as identical,
       min(landed_at) as first_landed_at, max(landed_at) as last_landed_at
from packets where packet_type = 170
group by recording_id, system_id, channel, payload_type, packet_id
having count(*) >= 2
