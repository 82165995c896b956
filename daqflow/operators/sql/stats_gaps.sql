-- Seconds without a report strictly between a timing source's first and last second.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
p as (select recording_id, system_id, payload_type, hex(payload) as h, octet_length(payload) as size
      from valid where payload_type in (3, 4, 5, 11)),
t as (select *, case when payload_type = 11 then case when size >= 20 then ('0x' || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2))::BIGINT * 1000000000 end
                     else case when size >= 8 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end end as t_ns from p),
secs as (select distinct recording_id, system_id, payload_type, t_ns // 1000000000 as sec from t where t_ns is not null),
b as (select recording_id, system_id, payload_type, min(sec) as lo, max(sec) as hi from secs group by all),
allsec as (select recording_id, system_id, payload_type, unnest(range(lo + 1, hi)) as missing_sec from b where hi - lo > 1)
select a.* from allsec a anti join secs s
  on s.recording_id = a.recording_id and s.system_id = a.system_id and s.payload_type = a.payload_type and s.sec = a.missing_sec
