-- Time-stamp packets whose four second counters disagree.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
p as (select recording_id, system_id, packet_id, hex(payload) as h, octet_length(payload) as size from valid where payload_type = 11),
ts as (select recording_id, system_id, packet_id,
  case when size >= 20 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT end as status,
  case when size >= 20 then ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end as sec_emac1,
  case when size >= 20 then ('0x' || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT end as sec_fpga,
  case when size >= 20 then ('0x' || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) || substr(h, 25, 2))::BIGINT end as sec_irig,
  case when size >= 20 then ('0x' || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2))::BIGINT end as sec_linux
  from p)
select recording_id, system_id, packet_id, sec_linux,
  sec_fpga - sec_linux as fpga_minus_linux, sec_irig - sec_linux as irig_minus_linux, sec_emac1 - sec_linux as emac_minus_linux
from ts
where sec_emac1 is not null and sec_fpga is not null and sec_irig is not null and sec_linux is not null
  and not (sec_emac1 = sec_fpga and sec_fpga = sec_irig and sec_irig = sec_linux)
