-- with: named_deals
SELECT d.*, total_activities, calls_count, emails_count, touches_count, deal_duration_seconds, days_to_close,
       NULL::DOUBLE AS sentiment_score, NULL::DOUBLE AS win_probability, manager_name, contact_name, company_name
FROM deals d JOIN named_deals USING (id)
