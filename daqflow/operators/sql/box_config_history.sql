-- Channel names per box across its recordings (by opening time), flagging renames.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
p as (select recording_id, system_id, packet_id, hex(payload) as h, octet_length(payload) as size
      from valid where payload_type = 6),
s as (select *, case when size >= 10 then ('0x' || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT end as ts from p),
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
last_of as (select recording_id, channel,
    arg_max(value, (packet_id, pos, system_id)) filter (where strpos(cmd, 'Channel_Name_') > 0) as name,
    arg_max(value, (packet_id, pos, system_id)) filter (where strpos(cmd, 'MU_Name_') > 0) as mu_name,
    arg_max(value_num, (packet_id, pos, system_id)) filter (where strpos(cmd, 'MU_Per_Volt_') > 0) as mpv
  from counted where channel between 0 and 15 group by recording_id, channel),
cc as (select e.recording_id, ch.channel::INTEGER as channel, l.name, l.mu_name, coalesce(l.mpv, 1.0) as mu_per_volt
       from eos e cross join (select unnest(range(16)) as channel) ch
       left join last_of l on l.recording_id = e.recording_id and l.channel = ch.channel),
j as (select cc.recording_id, f.system_id, cc.channel, f.opened_at, cc.name
      from cc join recording_files f on f.recording_id = cc.recording_id),
w as (select *, lag(name) over o as prev_name, row_number() over o as rn
      from j window o as (partition by system_id, channel order by opened_at, recording_id))
select recording_id, system_id, channel, opened_at, name, prev_name,
       rn > 1 and name is distinct from prev_name as renamed
from w
