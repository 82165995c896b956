-- Time of every metadata packet: (sec, nsec) at 0 for statistics, commands and
-- events; sec_linux at 16 with nsec 0 for time stamps; -9 for any other type.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
p as (select recording_id, system_id, payload_type, packet_id, hex(payload) as h, octet_length(payload) as size
      from valid where payload_type <> 2)
select recording_id, system_id, payload_type, packet_id,
  case when payload_type = 11 then case when size >= 20 then ('0x' || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2))::BIGINT * 1000000000 end
       when payload_type in (3, 4, 5, 6, 12) then case when size >= 8 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end
       else 0 end as t_ns,
  case when payload_type in (3, 4, 5, 6, 11, 12) then 0 else -9 end as time_error
from p
