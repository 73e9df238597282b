-- uses: cost_per_booking_by_channel, bookings_trend_over_time, channel_attribution
-- uses: booking_volume_by_timeslot, meeting_load_per_employee, channel_performance_summary
SELECT mart, 'success' AS status, NULL::VARCHAR AS error, row_count,
       coalesce(total, 0)::BIGINT AS bookings_total
FROM (
    SELECT 'daily_calls_booked_by_source', count(*), sum(bookings) FROM daily_calls_booked_by_source
    UNION ALL
    SELECT 'cost_per_booking_by_channel', count(*), sum(bookings) FROM cost_per_booking_by_channel
    UNION ALL
    SELECT 'bookings_trend_over_time', count(*), sum(bookings) FROM bookings_trend_over_time
    UNION ALL
    SELECT 'channel_attribution', count(*), sum(bookings) FROM channel_attribution
    UNION ALL
    SELECT 'booking_volume_by_timeslot', count(*), sum(bookings) FROM booking_volume_by_timeslot
    UNION ALL
    SELECT 'meeting_load_per_employee', count(*), sum(total_meetings) FROM meeting_load_per_employee
    UNION ALL
    SELECT 'channel_performance_summary', count(*), sum(bookings) FROM channel_performance_summary
) AS built (mart, row_count, total)
