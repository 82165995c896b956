-- Per-minute worst PTP offset, worst PPS error, non-good PTP status and missing ptp4l seconds.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
st as (select recording_id, system_id, payload_type, hex(payload) as h, octet_length(payload) as size
       from valid where payload_type in (3, 5)),
stv as (select recording_id, system_id, payload_type,
          case when payload_type = 3 and size >= 20 or payload_type = 5 and size >= 16
               then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end as t_ns,
          case when payload_type = 3 and size >= 20 or payload_type = 5 and size >= 16 then (('0x' || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT + 2147483648) % 4294967296 - 2147483648 end as v
        from st),
tsp as (select recording_id, system_id, packet_id, hex(payload) as h, octet_length(payload) as size from valid where payload_type = 11),
ts as (select recording_id, system_id, packet_id,
  case when size >= 20 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT end as status,
  case when size >= 20 then ('0x' || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2))::BIGINT end as sec_linux
  from tsp),
u as (select recording_id, system_id, t_ns // 60000000000 as minute,
             case when payload_type = 3 then abs(v) end as off, case when payload_type = 5 then abs(v) end as perr, 0 as bad
      from stv where t_ns is not null
      union all
      select recording_id, system_id, sec_linux // 60, null, null, case when (status // 8) % 8 <> 1 then 1 else 0 end
      from ts where sec_linux is not null),
g as (select recording_id, system_id, minute, max(off) as max_abs_offset, max(perr) as max_abs_pps_error,
             sum(bad)::BIGINT as bad_ptp_status from u group by all),
p3 as (select recording_id, system_id, hex(payload) as h, octet_length(payload) as size from valid where payload_type = 3),
secs as (select distinct recording_id, system_id, (('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT) // 1000000000 as sec from p3 where size >= 8),
b as (select recording_id, system_id, min(sec) as lo, max(sec) as hi from secs group by all),
allsec as (select recording_id, system_id, unnest(range(lo + 1, hi)) as missing_sec from b where hi - lo > 1),
miss as (select a.recording_id, a.system_id, a.missing_sec // 60 as minute, count(*) as n from allsec a anti join secs s
           on s.recording_id = a.recording_id and s.system_id = a.system_id and s.sec = a.missing_sec group by all)
select g.*, coalesce(m.n, 0)::BIGINT as missing_seconds
from g left join miss m on m.recording_id = g.recording_id and m.system_id = g.system_id and m.minute = g.minute
