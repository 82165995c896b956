-- Per-recording health: header, footer, end-of-state, uniform counts, gaps, repeats,
-- bad framing and decode errors; ok when all checks pass.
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
per_channel as (select recording_id, system_id, channel, sum(n) as samples from series group by all),
chans as (select unnest(range(16)) as channel),
systems as (select distinct recording_id, system_id from series),
grid as (
  select s.recording_id, s.system_id, c.channel, coalesce(p.samples, 0) as samples, p.samples is not null as present
  from systems s cross join chans c
  left join per_channel p on p.recording_id = s.recording_id and p.system_id = s.system_id and p.channel = c.channel),
uni as (select recording_id, system_id,
       sum(samples) filter (where channel = 0) as ch0_count,
       min(samples) as min_count, max(samples) as max_count, min(samples) = max(samples) as uniform,
       count(*) filter (where present)::INT as channels_present
from grid group by recording_id, system_id),
lcs as (select recording_id, hex(payload) as h, octet_length(payload) as size, packet_id from valid where payload_type = 6),
lt as (select recording_id, packet_id, case when size >= 12 then
         split_part(decode(unhex(substr(h, 25, 2 * least(('0x' || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT, size - 12)))), chr(0), 1) end as text from lcs),
eos as (select recording_id, bool_or(coalesce(strpos(text, 'state eos') > 0, false)) as has_eos from lt group by all),
hh as (select recording_id, bool_or(octet_length(raw) = 5121 and substr(hex(raw), 1, 2) = 'AC') as has_header
       from header_packets group by all),
ff as (select recording_id, bool_or(octet_length(raw) = 672 and substr(hex(raw), 1, 2) = 'AB') as has_footer
       from footer_packets group by all),
un as (select recording_id, bool_and(uniform) as uniform from uni group by all),
g as (select recording_id, packet_id - lag(packet_id) over (partition by recording_id, system_id, channel order by packet_id) - 1 as gap
      from valid where payload_type = 2),
gaps as (select recording_id, sum(gap) filter (where gap > 0) as gaps from g group by all),
fr as (select recording_id, count(*) filter (where packet_type = 170) as framed,
              count(*) filter (where packet_type is distinct from 170) as bad_framing from packets group by all),
vc as (select recording_id, count(*) as valid_n from valid group by all),
bd as (select recording_id, count(*) filter (where decode_error <> 0) as bad_decode from series group by all),
ids as (select recording_id from packets union select recording_id from recording_files
        union select recording_id from header_packets union select recording_id from footer_packets),
r as (select i.recording_id, coalesce(hh.has_header, false) as has_header, coalesce(ff.has_footer, false) as has_footer,
        coalesce(eos.has_eos, false) as has_eos, coalesce(un.uniform, false) as uniform, coalesce(gaps.gaps, 0)::BIGINT as gaps,
        (coalesce(fr.framed, 0) - coalesce(vc.valid_n, 0))::BIGINT as repeats, coalesce(fr.bad_framing, 0)::BIGINT as bad_framing,
        coalesce(bd.bad_decode, 0)::BIGINT as bad_decode
      from ids i left join hh using (recording_id) left join ff using (recording_id) left join eos using (recording_id)
      left join un using (recording_id) left join gaps using (recording_id) left join fr using (recording_id)
      left join vc using (recording_id) left join bd using (recording_id))
select *, has_header and has_footer and has_eos and uniform and gaps = 0 and repeats = 0 and bad_framing = 0 and bad_decode = 0 as ok
from r
