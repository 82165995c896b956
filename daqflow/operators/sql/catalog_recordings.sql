-- One row per recording file with header title, footer extent, channel count and bytes.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
hdr as (
  select recording_id, system_id, channel, packet_id, landed_at, octet_length(payload) as size,
         case when octet_length(payload) >= 12 then
           ('0x' || substr(hex(payload), 7, 2) || substr(hex(payload), 5, 2) || substr(hex(payload), 3, 2) || substr(hex(payload), 1, 2))::UBIGINT
         end as w0,
         case when octet_length(payload) >= 12 then
           ('0x' || substr(hex(payload), 23, 2) || substr(hex(payload), 21, 2) || substr(hex(payload), 19, 2) || substr(hex(payload), 17, 2))::BIGINT * 1000000000
           + ('0x' || substr(hex(payload), 15, 2) || substr(hex(payload), 13, 2) || substr(hex(payload), 11, 2) || substr(hex(payload), 9, 2))::BIGINT
         end as t0_ns
  from valid where payload_type = 2),
info as (
  select *, (w0 >> 30)::INT as pack_raw, ((((w0 >> 8) & 4095)::BIGINT) - 2) * 4 as sbytes from hdr),
dec as (
  select *,
    case when size >= 12 then pack_raw end as pack,
    case when size >= 12 then (case when pack_raw = 3 then 0
         else trunc(sbytes / (case pack_raw when 0 then 4 when 1 then 3 else 2 end))::INT end) end as n_samples,
    case when size = 0 then -2 when size < 12 then -6 when pack_raw = 3 then -5
         when size - 12 < sbytes then -4 when size - 12 > sbytes then -3 else 0 end as info_error
  from info),
series as (
  select *, case when size < 3 then -8 else info_error end as decode_error,
    case when (case when size < 3 then -8 else info_error end) in (0, -3, -4) then greatest(n_samples, 0) else 0 end as n
  from dec),
hp as (select recording_id, hex(raw) as h, octet_length(raw) as size from header_packets),
kw as (select recording_id, case when size > 1 then split_part(decode(unhex(substr(h, 3, 2 * (4096)))), chr(0), 1) end as keyword_value from hp),
lines as (select recording_id, unnest(string_split(keyword_value, chr(10))) as line,
                 generate_subscripts(string_split(keyword_value, chr(10)), 1) as pos from kw where keyword_value is not null),
l2 as (select recording_id, pos, regexp_replace(line, chr(13) || '$', '') as line from lines),
title as (select recording_id, arg_max(trim(substr(line, strpos(line, '=') + 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), pos) as title
          from l2 where strpos(line, '=') > 0 and trim(substr(line, 1, strpos(line, '=') - 1), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'title' group by all),
fp as (select recording_id, hex(raw) as h, octet_length(raw) = 672 and substr(hex(raw), 1, 2) = 'AB' as ok from footer_packets),
ft as (select recording_id, TRY_CAST(('0x' || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2))::UBIGINT AS BIGINT) as start_ns, TRY_CAST(('0x' || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2))::UBIGINT AS BIGINT) as end_ns from fp where ok),
ch as (select recording_id, sum(n)::BIGINT as channels from
         (select recording_id, system_id, count(distinct channel) as n from series group by all) group by all),
bytes_ as (select recording_id, sum(16 + payload_size)::BIGINT as data_bytes from valid group by all)
select f.recording_id, f.system_id,
       nullif(trim(f.site, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') as site, t.title, ft.start_ns, ft.end_ns,
       coalesce(ch.channels, 0)::BIGINT as channels, coalesce(bytes_.data_bytes, 0)::BIGINT as data_bytes, f.closed_at is null as live
from recording_files f left join title t using (recording_id) left join ft using (recording_id)
left join ch using (recording_id) left join bytes_ using (recording_id)
