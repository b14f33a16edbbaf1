-- uses: lowercase_columns
SELECT * FROM lowercase_columns AS upper_case (
    ROW_NO, ID_NOTICE_CAN, TED_NOTICE_URL, YEAR, DT_DISPATCH, CANCELLED, CAE_NAME, CAE_TOWN,
    ISO_COUNTRY_CODE, CAE_TYPE, TYPE_OF_CONTRACT, B_FRA_AGREEMENT, CPV, VALUE_EURO,
    VALUE_EURO_FIN_1, VALUE_EURO_FIN_2, B_EU_FUNDS, TOP_TYPE, CRIT_CODE, CRIT_PRICE_WEIGHT,
    ID_AWARD, ID_LOT_AWARDED, WIN_NAME, WIN_TOWN, WIN_COUNTRY_CODE, B_CONTRACTOR_SME,
    NUMBER_OFFERS, AWARD_EST_VALUE_EURO, AWARD_VALUE_EURO, AWARD_VALUE_EURO_FIN_1, DT_AWARD,
    AWARD_YEAR, AWARD_QUARTER, AWARD_MONTH, CPV_DIVISION, COVID_PERIOD, VALUE_BAND, IS_SME,
    IS_FRAMEWORK, COMPETITION_LEVEL, IS_FIRST_AWARD)
