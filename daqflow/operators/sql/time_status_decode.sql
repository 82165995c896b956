-- Clock status word of time-stamp packets split into four 3-bit fields.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
p as (select recording_id, system_id, packet_id, hex(payload) as h, octet_length(payload) as size from valid where payload_type = 11),
s as (select recording_id, system_id, packet_id, case when size >= 20 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT end as status from p),
f as (select recording_id, system_id, packet_id,
        (status // 1) % 8 as pps_src, (status // 8) % 8 as ptp_sts, (status // 64) % 8 as irig_sts, (status // 512) % 8 as pps_ext_sts
      from s)
select recording_id, system_id, packet_id,
  pps_src::INTEGER as pps_src, case when pps_src = 0 then 'UNKNOWN' when pps_src = 1 then 'PTP' when pps_src = 2 then 'IRIG_AM' when pps_src = 3 then 'IRIG_DCLS' when pps_src = 4 then 'EXTERNAL_PPS' when pps_src is not null then 'UNDEFINED' end as pps_src_label,
  ptp_sts::INTEGER as ptp_sts, case when ptp_sts = 0 then 'UNKNOWN' when ptp_sts = 1 then 'GOOD' when ptp_sts = 2 then 'REDETECTED_GM' when ptp_sts = 3 then 'OFF' when ptp_sts = 4 then 'NO_GM' when ptp_sts = 5 then 'RESTARING' when ptp_sts is not null then 'UNDEFINED' end as ptp_label,
  irig_sts::INTEGER as irig_sts, case when irig_sts = 0 then 'UNKNOWN' when irig_sts = 1 then 'GOOD' when irig_sts = 2 then 'NO_SIGNAL' when irig_sts = 3 then 'SIG_ERROR' when irig_sts is not null then 'UNDEFINED' end as irig_label,
  pps_ext_sts::INTEGER as pps_ext_sts, case when pps_ext_sts = 0 then 'UNKNOWN' when pps_ext_sts = 1 then 'ABS_TIME_SET' when pps_ext_sts = 2 then 'ABS_TIME_NOT_SET' when pps_ext_sts = 3 then 'PPS_LOST' when pps_ext_sts is not null then 'UNDEFINED' end as pps_ext_label
from f
