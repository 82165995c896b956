-- Changes of a box's clock status word, ordered by sec_linux then packet id.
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
  from p),
l as (select *, case when status % 8 = 0 then 'UNKNOWN' when status % 8 = 1 then 'PTP' when status % 8 = 2 then 'IRIG_AM' when status % 8 = 3 then 'IRIG_DCLS' when status % 8 = 4 then 'EXTERNAL_PPS' when status % 8 is not null then 'UNDEFINED' end as pps_src_label, case when (status // 8) % 8 = 0 then 'UNKNOWN' when (status // 8) % 8 = 1 then 'GOOD' when (status // 8) % 8 = 2 then 'REDETECTED_GM' when (status // 8) % 8 = 3 then 'OFF' when (status // 8) % 8 = 4 then 'NO_GM' when (status // 8) % 8 = 5 then 'RESTARING' when (status // 8) % 8 is not null then 'UNDEFINED' end as ptp_label from ts),
c as (select *, lag(status) over w as prev_status, lag(ptp_label) over w as prev_ptp_label,
        lag(pps_src_label) over w as prev_pps_src_label, row_number() over w as rn
      from l window w as (partition by recording_id, system_id order by sec_linux, packet_id))
select recording_id, system_id, packet_id, sec_linux, prev_status, status, prev_ptp_label, ptp_label,
       prev_pps_src_label, pps_src_label
from c where rn > 1 and status is distinct from prev_status
