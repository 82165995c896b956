-- Count, min, max, mean and RMS of volts per channel.
with valid as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by recording_id, system_id, channel, payload_type, packet_id
      order by landed_at, payload) as rn
    from packets where packet_type = 170)
  where rn = 1),
hdr as (
  select recording_id, system_id, channel, packet_id, landed_at, hex(payload) as h, octet_length(payload) as size,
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
raw24 as (select *,
  case when decode_error in (0, -3) then
    case pack
      when 0 then [('0x' || substr(h, 2 * (12 + 4 * i + 2) + 1, 2) || substr(h, 2 * (12 + 4 * i + 1) + 1, 2) || substr(h, 2 * (12 + 4 * i + 0) + 1, 2))::INTEGER for i in range(greatest(n_samples, 0))]
      when 1 then [('0x' || substr(h, 2 * (12 + 3 * i + 2) + 1, 2) || substr(h, 2 * (12 + 3 * i + 1) + 1, 2) || substr(h, 2 * (12 + 3 * i + 0) + 1, 2))::INTEGER for i in range(greatest(n_samples, 0))]
      else [('0x' || substr(h, 2 * (12 + 2 * i + 1) + 1, 2) || substr(h, 2 * (12 + 2 * i + 0) + 1, 2))::INTEGER for i in range(greatest(n_samples, 0))]
    end
  end as words
  from series),
decoded as (select * exclude (words),
  case when pack = 2 then [(case when x >= 32768 then x - 65536 else x end) * 256 for x in words]
       else [case when x >= 8388608 then x - 16777216 else x end for x in words] end as samples,
  decode_error = -4 as muted
  from raw24),
filled as (select * exclude (samples),
  case when decode_error = -4 then [0::INTEGER for x in range(greatest(n_samples, 0))] else samples end as samples
  from decoded),
v as (select recording_id, system_id, channel, unnest(samples) / 838930.3473257934 as v from filled where samples is not null)
select recording_id, system_id, channel, count(*) as n, min(v) as min_v, max(v) as max_v, avg(v) as mean_v,
       sqrt(avg(v * v)) as rms_v
from v group by all
