-- Configured against measured sample rate (within 1 % is ok).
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
lp as (select recording_id, system_id, packet_id, hex(payload) as h, octet_length(payload) as size
      from valid where payload_type = 6),
s as (select *, case when size >= 10 then ('0x' || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT end as ts from lp),
lcs as (select recording_id, system_id, packet_id,
  case when size >= 12 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end as t_ns,
  case when size >= 12 then split_part(decode(unhex(substr(h, 25, 2 * (least(ts, size - 12))))), chr(0), 1) end as text
  from s),
raw_lines as (select recording_id, system_id, packet_id, t_ns,
    unnest(string_split(coalesce(text, ''), chr(10))) as line,
    generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as k
  from lcs),
kept as (select recording_id, system_id, packet_id, t_ns, k, regexp_replace(line, chr(13) || '$', '') as line
         from raw_lines where regexp_matches(regexp_replace(line, chr(13) || '$', ''), '[^ \t\n\x0B\f\r]')),
tok as (select *, (row_number() over (partition by recording_id, system_id, packet_id order by k) - 1)::INTEGER as pos,
          regexp_split_to_array(regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[ \t\n\x0B\f\r]+') as t
        from kept),
parsed0 as (select recording_id, system_id, packet_id, pos, t_ns, t, len(t) as nt,
              len(t) >= 3 and regexp_full_match(t[len(t)], '[0-9]+') as has_channel
            from tok),
lines as (select recording_id, system_id, packet_id, pos, t_ns, t[1] as cmd,
    case when has_channel then array_to_string(t[2:nt - 1], ' ') when nt >= 2 then array_to_string(t[2:nt], ' ') end as value,
    case when has_channel then TRY_CAST(t[nt] AS INTEGER) end as channel
  from parsed0),
parsed as (select *, coalesce(TRY_CAST(regexp_extract(coalesce(value, ''), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?', 0) AS DOUBLE), 0.0) as value_num from lines),
eos as (select recording_id, min(case when strpos(text, 'state eos') > 0 then packet_id end) as eos_packet_id
        from lcs group by recording_id),
counted as (select p.*, e.eos_packet_id from parsed p join eos e using (recording_id)
            where e.eos_packet_id is null or p.packet_id <= e.eos_packet_id),
state as (select recording_id, cmd, channel, arg_max(value, (packet_id, pos, system_id)) as value,
            arg_max(value_num, (packet_id, pos, system_id)) as value_num, max(eos_packet_id) as eos_packet_id
          from counted group by recording_id, cmd, channel),
sr as (select e.recording_id, s.sample_rate, e.eos_packet_id is not null as has_eos from eos e left join
        (select recording_id, arg_max(value_num, (packet_id, pos, system_id)) as sample_rate
         from counted where strpos(cmd, 'Sample_Rate_') > 0 group by recording_id) s using (recording_id)),
ch0 as (select recording_id, system_id, packet_id, t0_ns, n from series where channel = 0 and t0_ns is not null),
lagged as (select *, t0_ns - lag(t0_ns) over w as dt_ns, lag(n) over w as prev_n
           from ch0 window w as (partition by recording_id, system_id order by packet_id)),
rates as (select recording_id, system_id, packet_id, dt_ns, case when dt_ns > 0 then n / dt_ns * 1e9 end as sr_measured,
                 lag(dt_ns) over (partition by recording_id, system_id order by packet_id) as prev_dt
          from lagged),
meas as (select recording_id, system_id, arg_max(sr_measured, packet_id) filter (where sr_measured is not null) as sr_measured,
                count(*) filter (where dt_ns is not null and prev_dt is not null and dt_ns <> prev_dt) as changes
         from rates group by all),
totals as (select recording_id, system_id, channel, sum(n) as total from series group by all),
aligned as (select recording_id, system_id,
              case when count(*) filter (where channel between 0 and 15) = 16
                   then min(total) filter (where channel between 0 and 15) // 8192 else 0 end as aligned_blocks
            from totals group by all),
base as (select recording_id, system_id, count(distinct channel)::INTEGER as n_channels, min(t0_ns) as first_t_ns,
                max(t0_ns) as last_t_ns from series group by all),
summary as (select b.recording_id, b.system_id, sr.sample_rate as sample_rate_config, m.sr_measured,
                   coalesce(m.changes, 0) as sr_changes, b.n_channels, coalesce(a.aligned_blocks, 0)::BIGINT as aligned_blocks,
                   b.first_t_ns, b.last_t_ns
            from base b left join sr on sr.recording_id = b.recording_id
            left join meas m on m.recording_id = b.recording_id and m.system_id = b.system_id
            left join aligned a on a.recording_id = b.recording_id and a.system_id = b.system_id),
c as (select *, case when sample_rate_config > 0 and sr_measured is not null
                     then abs(sr_measured - sample_rate_config) / sample_rate_config end as rel_diff from summary)
select recording_id, system_id, sample_rate_config, sr_measured, rel_diff,
  case when sample_rate_config is null or sample_rate_config <= 0 then 'no_config'
       when sr_measured is null then 'no_measure' when rel_diff <= 0.01 then 'ok' else 'mismatch' end as status
from c
