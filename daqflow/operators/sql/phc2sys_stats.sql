-- Clock-sync daemon statistics packets.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
p as (select recording_id, system_id, packet_id, hex(payload) as h, octet_length(payload) as size from valid where payload_type = 4)
select recording_id, system_id, packet_id,
  case when size >= 20 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end as t_ns,
  case when size >= 20 then (('0x' || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT + 2147483648) % 4294967296 - 2147483648 end as offset,
  case when size >= 20 then (('0x' || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) || substr(h, 25, 2))::BIGINT + 2147483648) % 4294967296 - 2147483648 end as freq,
  case when size >= 20 then (('0x' || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2))::BIGINT + 2147483648) % 4294967296 - 2147483648 end as path_delay
from p
