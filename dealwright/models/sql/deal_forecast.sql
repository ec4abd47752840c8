-- with: open_deal_forecast
SELECT * FROM open_deal_forecast
