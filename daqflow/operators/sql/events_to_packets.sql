-- Each user event with the latest channel packet of its channel at or before the event.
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
ep as (select recording_id, system_id, packet_id, channel, hex(payload) as h, octet_length(payload) as size
       from valid where payload_type = 12),
ev as (select recording_id, system_id, packet_id as event_packet_id, channel,
         case when size >= 12 then ('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2))::BIGINT * 1000000000 + ('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2))::BIGINT end as t_ns,
         case when size >= 12 then ('0x' || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2))::BIGINT end as event_id,
         case when size >= 12 then split_part(decode(unhex(substr(h, 25, 2 * (128)))), chr(0), 1) end as event
       from ep),
m as (select ev.event_packet_id, ev.recording_id, ev.system_id,
        arg_max(s.packet_id, (s.t0_ns, s.packet_id)) as packet_id, max(s.t0_ns) as t0
      from ev join series s on s.recording_id = ev.recording_id and s.system_id = ev.system_id and s.channel = ev.channel
        and s.t0_ns is not null and s.t0_ns <= ev.t_ns
      group by all)
select ev.recording_id, ev.system_id, ev.event_packet_id, ev.channel, ev.event_id, ev.event,
       m.packet_id, ev.t_ns - m.t0 as offset_ns
from ev left join m on m.recording_id = ev.recording_id and m.system_id = ev.system_id and m.event_packet_id = ev.event_packet_id
