-- Stored footer counts and extent against the packets, per recording and channel 0-15.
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
fp as (select recording_id, hex(raw) as h, octet_length(raw) as size from footer_packets),
ftr as (select recording_id, coalesce(size = 672 and substr(h, 1, 2) = 'AB', false) as ok, h from fp),
footer as (select recording_id, ok as footer_ok,
  case when ok then TRY_CAST(('0x' || substr(h, 31, 2) || substr(h, 29, 2) || substr(h, 27, 2) || substr(h, 25, 2) || substr(h, 23, 2) || substr(h, 21, 2) || substr(h, 19, 2) || substr(h, 17, 2))::UBIGINT AS BIGINT) end as start_ns,
  case when ok then TRY_CAST(('0x' || substr(h, 47, 2) || substr(h, 45, 2) || substr(h, 43, 2) || substr(h, 41, 2) || substr(h, 39, 2) || substr(h, 37, 2) || substr(h, 35, 2) || substr(h, 33, 2))::UBIGINT AS BIGINT) end as end_ns,
  case when ok then [TRY_CAST(('0x' || substr(h, 63, 2) || substr(h, 61, 2) || substr(h, 59, 2) || substr(h, 57, 2) || substr(h, 55, 2) || substr(h, 53, 2) || substr(h, 51, 2) || substr(h, 49, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 79, 2) || substr(h, 77, 2) || substr(h, 75, 2) || substr(h, 73, 2) || substr(h, 71, 2) || substr(h, 69, 2) || substr(h, 67, 2) || substr(h, 65, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 95, 2) || substr(h, 93, 2) || substr(h, 91, 2) || substr(h, 89, 2) || substr(h, 87, 2) || substr(h, 85, 2) || substr(h, 83, 2) || substr(h, 81, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 111, 2) || substr(h, 109, 2) || substr(h, 107, 2) || substr(h, 105, 2) || substr(h, 103, 2) || substr(h, 101, 2) || substr(h, 99, 2) || substr(h, 97, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 127, 2) || substr(h, 125, 2) || substr(h, 123, 2) || substr(h, 121, 2) || substr(h, 119, 2) || substr(h, 117, 2) || substr(h, 115, 2) || substr(h, 113, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 143, 2) || substr(h, 141, 2) || substr(h, 139, 2) || substr(h, 137, 2) || substr(h, 135, 2) || substr(h, 133, 2) || substr(h, 131, 2) || substr(h, 129, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 159, 2) || substr(h, 157, 2) || substr(h, 155, 2) || substr(h, 153, 2) || substr(h, 151, 2) || substr(h, 149, 2) || substr(h, 147, 2) || substr(h, 145, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 175, 2) || substr(h, 173, 2) || substr(h, 171, 2) || substr(h, 169, 2) || substr(h, 167, 2) || substr(h, 165, 2) || substr(h, 163, 2) || substr(h, 161, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 191, 2) || substr(h, 189, 2) || substr(h, 187, 2) || substr(h, 185, 2) || substr(h, 183, 2) || substr(h, 181, 2) || substr(h, 179, 2) || substr(h, 177, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 207, 2) || substr(h, 205, 2) || substr(h, 203, 2) || substr(h, 201, 2) || substr(h, 199, 2) || substr(h, 197, 2) || substr(h, 195, 2) || substr(h, 193, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 223, 2) || substr(h, 221, 2) || substr(h, 219, 2) || substr(h, 217, 2) || substr(h, 215, 2) || substr(h, 213, 2) || substr(h, 211, 2) || substr(h, 209, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 239, 2) || substr(h, 237, 2) || substr(h, 235, 2) || substr(h, 233, 2) || substr(h, 231, 2) || substr(h, 229, 2) || substr(h, 227, 2) || substr(h, 225, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 255, 2) || substr(h, 253, 2) || substr(h, 251, 2) || substr(h, 249, 2) || substr(h, 247, 2) || substr(h, 245, 2) || substr(h, 243, 2) || substr(h, 241, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 271, 2) || substr(h, 269, 2) || substr(h, 267, 2) || substr(h, 265, 2) || substr(h, 263, 2) || substr(h, 261, 2) || substr(h, 259, 2) || substr(h, 257, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 287, 2) || substr(h, 285, 2) || substr(h, 283, 2) || substr(h, 281, 2) || substr(h, 279, 2) || substr(h, 277, 2) || substr(h, 275, 2) || substr(h, 273, 2))::UBIGINT AS BIGINT), TRY_CAST(('0x' || substr(h, 303, 2) || substr(h, 301, 2) || substr(h, 299, 2) || substr(h, 297, 2) || substr(h, 295, 2) || substr(h, 293, 2) || substr(h, 291, 2) || substr(h, 289, 2))::UBIGINT AS BIGINT)] end as sample_counts,
  case when ok then TRY_CAST(('0x' || substr(h, 319, 2) || substr(h, 317, 2) || substr(h, 315, 2) || substr(h, 313, 2) || substr(h, 311, 2) || substr(h, 309, 2) || substr(h, 307, 2) || substr(h, 305, 2))::UBIGINT AS BIGINT) end as file_size,
  case when ok then split_part(decode(unhex(substr(h, 833, 2 * (256)))), chr(0), 1) end as keyword_value
  from ftr),
computed as (
  select recording_id, channel,
    sum(case when info_error in (0, -3, -4) then greatest(n_samples, 0) else 0 end) as computed
  from series group by recording_id, channel),
extent as (select recording_id, min(t0_ns) as t_min, max(t0_ns) as t_max from series group by recording_id),
stored as (select recording_id, start_ns, end_ns, unnest(sample_counts) as stored,
                  generate_subscripts(sample_counts, 1) - 1 as channel
           from footer where footer_ok)
select s.recording_id, s.channel::INTEGER as channel, s.stored, coalesce(c.computed, 0)::BIGINT as computed,
  coalesce(s.stored = coalesce(c.computed, 0), false) as counts_match,
  coalesce(s.start_ns = e.t_min, false) as start_ok, coalesce(s.end_ns = e.t_max, false) as end_ok
from stored s left join computed c on c.recording_id = s.recording_id and c.channel = s.channel
left join extent e on e.recording_id = s.recording_id
